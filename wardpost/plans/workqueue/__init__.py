"""List, claim, update and reconcile rows in the worklist and requests queues."""
