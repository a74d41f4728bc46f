"""DataFrame operators: counting, disclosure rules, reports and analyses."""
