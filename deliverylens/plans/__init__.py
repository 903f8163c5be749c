"""The service's reports, dashboard metrics and publishing jobs."""
