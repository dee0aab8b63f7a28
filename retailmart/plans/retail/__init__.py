"""The retail warehouse: staging, marts, history, data tests and the reports built on them."""
