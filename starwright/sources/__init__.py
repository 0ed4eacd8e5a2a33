"""Readers, the delivered-CSV parser and the versioned warehouse store."""
