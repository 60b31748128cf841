"""Readers that turn raw landed tables and text files into typed rows.

Each parser returns ``(valid, quarantine)``: malformed input is kept aside with
its position and, where useful, a reason, instead of stopping the job.
"""
