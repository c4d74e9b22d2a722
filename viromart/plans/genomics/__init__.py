"""Gene-level jobs: functional profiles, genome structure and vOTU relatedness."""
