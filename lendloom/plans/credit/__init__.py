"""Credit quality of the loan book: arrears, write-offs, impairment, vintages and flow rates."""
