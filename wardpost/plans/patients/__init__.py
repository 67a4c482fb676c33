"""Patient-level analysis of requests: entity resolution, address history and duplicate mail detection."""
