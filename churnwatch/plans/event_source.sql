SELECT "offset", "partition", "timestamp", "value" FROM event_messages
