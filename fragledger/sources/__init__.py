"""Readers of the landed inputs: match documents, listing responses, zipped text logs and
vanity URL history."""
