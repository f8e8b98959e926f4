"""Sources and sinks: tables, topics, object folders, archives, manifests and weights."""
