-- The answers after the cutoff, with all their columns.
SELECT * FROM placed_polls WHERE mid_date > DATE '2024-07-01'
