-- The history's windows as the newest autoencoder sees them.
SELECT *, window_start::DATE AS log_date
FROM scores_by_autoencoder WHERE origin = 'history' AND is_newest
