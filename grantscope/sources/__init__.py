"""Readers that turn raw exports into the flat tables the audit works on."""
