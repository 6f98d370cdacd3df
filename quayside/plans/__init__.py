"""Jobs: staging, CORE rebuilds, marts, reports and the daily run."""
