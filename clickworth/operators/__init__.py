"""Attribution pipeline steps, each implemented as a DataFrame transformation."""
