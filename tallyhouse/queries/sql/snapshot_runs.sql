SELECT unnest(['2024-01-01', '2025-01-01', 'infinity'])::TIMESTAMP AS sees_before
