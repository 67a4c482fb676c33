"""Worker monitoring based on log events and fulfilment attempts."""
