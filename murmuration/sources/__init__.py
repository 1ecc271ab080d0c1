"""Table, topic and log-folder readers and writers, and the replay-safe batch sinks."""
