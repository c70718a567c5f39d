"""Landing raw extracts, reading stored tables and versioned table storage."""
