"""Keyword capture over a message stream: decoding, matching, exactly-once JSON-lines
capture with a quarantine for undecodable payloads, and reports over what was captured."""
