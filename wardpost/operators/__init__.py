"""Generic DataFrame operators with no domain logic for requests, patients or facilities."""
