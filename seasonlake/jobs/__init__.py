"""Jobs that write to a lake: fetching responses, loading seasons and migrating legacy layouts."""
