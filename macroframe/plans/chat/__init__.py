"""Chat memory, prompts and completions, processed in batch across all sessions."""
