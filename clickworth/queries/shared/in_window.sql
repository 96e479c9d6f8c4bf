-- Whether data_date lies in the default window.
data_date BETWEEN DATE '2024-01-02' AND DATE '2024-01-29'
