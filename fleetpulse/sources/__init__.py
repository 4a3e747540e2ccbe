"""Reading raw tables, typed scans, the topic log and report sinks."""
