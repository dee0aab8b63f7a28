"""Search over operational documents: indexing, retrieval, related documents and topic clusters."""
