"""End-to-end jobs that compose operators over whole table sets."""
