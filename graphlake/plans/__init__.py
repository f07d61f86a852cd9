"""End-to-end jobs that write and maintain datasets: exports, releases and subdatasets."""
