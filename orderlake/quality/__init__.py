"""Data quality rules, the quality gate, and audits for issues the gate does not cover."""
