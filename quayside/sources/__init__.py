"""Where data comes from: RAW deliveries, strict CSV, landing, parsed snapshots, JDBC."""
