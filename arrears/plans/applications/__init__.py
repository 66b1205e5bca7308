"""Batch jobs for loan applications and applicant credit history."""
