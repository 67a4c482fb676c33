"""Store maintenance: initialization, database import and table validation."""
