SELECT email, utility FROM public_utilities
