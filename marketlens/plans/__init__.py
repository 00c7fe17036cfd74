"""The analyses, checks and report jobs, as DataFrame plans over a dataset."""
