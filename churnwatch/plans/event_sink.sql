SELECT "value" FROM event_messages WHERE "value" IS NOT NULL
