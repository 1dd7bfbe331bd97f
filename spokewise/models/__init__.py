"""Models for ride duration, rider type, destination, demand and station clustering."""
