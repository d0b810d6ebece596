"""Column expressions: lenient integer reading, clock-time features, hashing."""

from tarmac.functions.clock import departure_timestamp, hhmm_hour, local_micros, local_minute, residual_delay
from tarmac.functions.parsing import integer_or_null, is_missing_text, lenient_int
from tarmac.functions.hashing import row_fingerprint, uniform_from_hash

__all__ = [
    "departure_timestamp", "hhmm_hour", "local_micros", "local_minute", "residual_delay", "integer_or_null",
    "is_missing_text", "lenient_int", "row_fingerprint", "uniform_from_hash",
]
