"""Reading and writing: tables, raw broker messages and the published feeds."""
