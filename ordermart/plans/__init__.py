"""Jobs: ID lookups, star schema, marts, reports, dashboards, checks, publishing."""
