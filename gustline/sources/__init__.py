"""Readers. Each applies a declared schema; none infers one."""
