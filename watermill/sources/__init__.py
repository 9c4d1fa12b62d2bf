"""Sources and sinks: landed tables, topics (Kafka or JSON-lines folders) and console logs."""
