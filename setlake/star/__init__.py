"""The star schema: the Sets, Profile and Date dimensions and the OwnedSets fact table."""
