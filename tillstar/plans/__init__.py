"""Jobs that populate and maintain a warehouse: loads, corrections, compaction and exports."""
