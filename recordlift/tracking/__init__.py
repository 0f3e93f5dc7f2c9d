"""Job execution tracking (ledger, checkpoints, audit trail, request log) and reporting."""
