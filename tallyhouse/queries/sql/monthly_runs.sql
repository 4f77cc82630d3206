SELECT unnest(['2025-05-01', '2025-06-01', 'infinity'])::TIMESTAMP AS sees_before
