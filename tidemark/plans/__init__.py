"""Bronze, silver and gold models, storage and the refresh jobs."""
