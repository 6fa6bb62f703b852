"""Read-only audits that detect data the sync missed, corrupted or misrouted."""
