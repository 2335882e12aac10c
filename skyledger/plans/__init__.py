"""Query plans: report questions, network analysis, revenue, operations and quality jobs."""
