"""DataFrame operators over conformed feeds: conform, checks and analytics."""
