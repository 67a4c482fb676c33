"""Management reports on the queues: volumes, dismissal reasons, backlog and turnaround time."""
