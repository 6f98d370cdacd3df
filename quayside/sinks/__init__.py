"""Where data goes: all-or-nothing table writes and schema listings."""
