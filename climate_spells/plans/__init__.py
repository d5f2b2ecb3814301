"""Multi-step jobs: publishing, landing, merging, the daily refresh, and one entry point per job."""
