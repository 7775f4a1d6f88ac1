"""Market intelligence: analyses of other advertisers' ads, and work queues for the collectors that fetch them."""
