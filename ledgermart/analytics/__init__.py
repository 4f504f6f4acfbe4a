"""Reports and statistical models over transactions, blocks, prices and addresses."""
