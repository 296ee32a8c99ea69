"""Internal operations records: follow-up notes, contacts and daily KPIs."""
