"""Sources and sinks: the music service, raw archives, CSV files, databases and scratch space."""
