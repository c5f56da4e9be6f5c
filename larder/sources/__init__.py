"""Reading landed tables, parsing response payloads, and planning requests."""
