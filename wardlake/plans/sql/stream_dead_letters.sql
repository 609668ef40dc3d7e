-- same as: dead_letter_messages
