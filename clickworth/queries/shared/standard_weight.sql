-- The weight of the column intent.
MAP {'branded': 3, 'transactional': 2, 'commercial': 1.5, 'navigational': 1, 'informational': 0.5}[intent]::DOUBLE
