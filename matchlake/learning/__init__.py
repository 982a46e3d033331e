"""Models trained on the migrated data: ratings, acceptance, segmentation, identity resolution and abuse detection."""
