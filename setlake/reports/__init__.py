"""Reports on the fact table. They expect the columns ``set_num``, ``profile_id``, ``owned_date`` and ``price``."""
