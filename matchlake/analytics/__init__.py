"""Match, conversation, friendship and hobby analytics on the migrated data."""
