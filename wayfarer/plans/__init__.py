"""End-to-end plans: panel builds, report tables, quality reports and runnable jobs."""
