"""Sources: raw tables as batch or streaming frames, file folders, message brokers."""
