-- County demographics with distinct own stores and distinct rival chains.
-- with: counties, own, master
SELECT * FROM master
