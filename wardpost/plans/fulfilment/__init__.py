"""Fulfilment: mail the facility's form for each pending request and report the outcome."""
