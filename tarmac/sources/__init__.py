"""Sources and sinks: table folders, landed CSV files, CSV export, scratch space."""

from tarmac.sources.tables import read_table
from tarmac.sources.workspace import remove_scratch, scratch_dir, shared_dir

__all__ = [
    "read_table",
    
    
    "remove_scratch", "scratch_dir", "shared_dir",
]
