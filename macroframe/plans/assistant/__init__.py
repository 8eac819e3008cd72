"""Batch question answering using report routing, text-to-SQL or an agent."""
