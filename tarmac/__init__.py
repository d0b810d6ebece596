"""Flight-delay data preparation, profiling and modelling on Spark."""
